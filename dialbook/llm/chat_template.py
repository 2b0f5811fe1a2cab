"""Chat template for serializing turns and their typed parts to text, and parsing them back.

Each turn's content is wrapped in a pair of markers. Within content, backslashes are doubled and
markers are escaped with a backslash after their first character, as in ``<\\/s>``. Content can
therefore never inject a marker, and unescaping restores the original text.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

# Opening and closing markers per role. Other roles are written by name, as in [ROLE]tool[/ROLE].
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_NAME_START = "[ROLE]"
_NAME_END = "[/ROLE]"
_NAMED_TURN_END = "[/TURN]"
PLACEHOLDERS = {
    kind: f"<|{kind}|>" for kind in ("image", "audio", "document", "attachment")
}

_TURN_MARKERS = (
    *sum(_ROLE_MARKERS.values(), ()),
    _NAME_START,
    _NAME_END,
    _NAMED_TURN_END,
)
_TURN_MARKER = re.compile(f"({'|'.join(map(re.escape, _TURN_MARKERS))})")
_CONTROL = re.compile(
    "|".join(map(re.escape, ("\\", *_TURN_MARKERS, *PLACEHOLDERS.values())))
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


class Piece(NamedTuple):
    """A segment of formatted output. If ``n_tokens`` is None, a tokenizer must supply the count."""

    text: str
    kind: str = "text"
    n_tokens: int | None = None
    uri: str | None = None


@dataclass(frozen=True)
class PartVisitor:
    """Flattens typed parts into pieces and computes the token count of each placeholder.

    An image costs one token per patch after being scaled to fit ``image_side``. Null, non-finite
    or non-positive sizes default to a full-size image, ``default_seconds`` or one page. Subclass
    this to compute attachment token counts for a different model.
    """

    patch_side: int = 28
    image_side: int = 896
    tokens_per_second: int = 25
    default_seconds: int = 30
    tokens_per_page: int = 800

    def flatten(self, parts: list[dict | None] | None) -> Iterator[Piece]:
        """Yield pieces in order, merging adjacent text before escaping to catch split markers."""
        pieces = (self.visit(part) for part in parts or () if part is not None)
        for is_text, group in groupby(pieces, lambda piece: piece.kind == "text"):
            yield from (
                [Piece(escape("".join(piece.text for piece in group)))]
                if is_text
                else group
            )

    def visit(self, part: dict) -> Piece:
        """Dispatch on the part's ``type``, defaulting to text."""
        return getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_other)(
            part
        )

    def visit_text(self, part: dict) -> Piece:
        """Return a text piece, treating null as an empty string."""
        return Piece(part.get("text") or "")

    def visit_image(self, part: dict) -> Piece:
        """Return an image placeholder with a token count based on ``width`` and ``height``."""
        sides = [
            _positive_or_default(part.get(side), self.image_side)
            for side in ("width", "height")
        ]
        max_side = max(*sides, self.image_side)
        patches = (
            math.ceil(side * self.image_side / max_side / self.patch_side)
            for side in sides
        )
        return _placeholder_piece("image", part, math.prod(patches))

    def visit_audio(self, part: dict) -> Piece:
        """Return an audio placeholder with a token count based on ``seconds``."""
        seconds = _positive_or_default(part.get("seconds"), self.default_seconds)
        return _placeholder_piece(
            "audio", part, math.ceil(seconds * self.tokens_per_second)
        )

    def visit_document(self, part: dict) -> Piece:
        """Return a document placeholder with a token count based on ``pages``."""
        pages = _positive_or_default(part.get("pages"), 1)
        return _placeholder_piece(
            "document", part, math.ceil(pages * self.tokens_per_page)
        )

    def visit_other(self, part: dict) -> Piece:
        """Return a one-token placeholder for an unknown part type, preserving its reference."""
        return _placeholder_piece("attachment", part, 1)


def escape(text: str) -> str:
    """Escape all backslashes, turn markers and placeholders in the text."""
    return _CONTROL.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def get_role_markers(role: str) -> tuple[list[Piece], Piece]:
    """Return a role's opening pieces and closing piece. Each marker is one special token."""
    if role in _ROLE_MARKERS:
        opening, closing = _ROLE_MARKERS[role]
        return [_marker_piece(opening)], _marker_piece(closing)
    return [
        _marker_piece(_NAME_START),
        Piece(escape(role)),
        _marker_piece(_NAME_END),
    ], _marker_piece(_NAMED_TURN_END)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in the formatted text."""
    role_by_marker = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}
    segments = _TURN_MARKER.split(formatted)
    custom_role = ""
    for marker, content in zip(segments[1::2], segments[2::2]):
        if marker == _NAME_START:
            custom_role = unescape(content)
        elif marker == _NAME_END or marker in role_by_marker:
            yield role_by_marker.get(marker, custom_role), unescape(content)


def _marker_piece(text: str) -> Piece:
    return Piece(text, "marker", 1)


def _placeholder_piece(kind: str, part: dict, n_tokens: int) -> Piece:
    return Piece(PLACEHOLDERS[kind], kind, n_tokens, part.get("uri"))


def _positive_or_default(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < math.inf else default
