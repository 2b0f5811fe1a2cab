"""Reports and exports over the stored contacts, memberships and attributes."""
