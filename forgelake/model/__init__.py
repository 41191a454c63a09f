"""The event model: table definitions and pure transformations from raw events to the star schema."""
