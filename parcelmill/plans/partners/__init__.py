"""Current and historical partners on contract items."""
