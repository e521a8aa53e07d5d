"""Score history (one score per equipment and month) and the tables and reports derived from it."""
