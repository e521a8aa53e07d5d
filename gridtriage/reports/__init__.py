"""The scorecard, with one row per piece of equipment, and the planning reports built on it."""
