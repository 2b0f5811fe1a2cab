"""Entity resolution: match and merge contact records that belong to the same person."""
