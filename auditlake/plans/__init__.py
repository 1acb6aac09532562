"""Multi-panel reports assembled into one plan over a single event scan."""
