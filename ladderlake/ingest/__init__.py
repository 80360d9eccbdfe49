"""Parse landed documents, reports and index pages into rows, and merge them into tables."""
