"""Entry point for ``python -m dialbook``."""

from dialbook.cli import main

main()
