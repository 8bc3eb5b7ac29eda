"""Sources: landing CSV lines and files, input tables, stored layers."""
