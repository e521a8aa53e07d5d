"""The scoring pipeline: its four levels, the loads that persist them and their trigger checks."""
