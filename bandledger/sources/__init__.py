"""Source readers. Schemas are explicit, and columns are matched by name, never by position."""
