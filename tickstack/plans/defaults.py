"""Settings a job uses when its caller gives none."""

# Run date of the weekly jobs: they work on the Monday-to-Saturday week before it.
AS_OF = "2024-03-06"
# Symbol of the ranking job's sample check.
SAMPLE_SYMBOL = "SSW"
# Rows of the archive preview and of the per-symbol count report.
PREVIEW_ROWS = 5
REPORT_ROWS = 50
