"""Record linkage for units and sites that appear under different numbers or spellings."""
