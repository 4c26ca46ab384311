"""DataFrame operators: windows, running aggregates, count windows, joins, rankings,
lateness classification and changelogs."""
