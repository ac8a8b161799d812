"""Quality checks on files, lines and exports that detect data the reports would silently drop or double-count."""
