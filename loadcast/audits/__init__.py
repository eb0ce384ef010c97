"""Data quality checks for records that the jobs would silently drop, miss or double-count."""
