"""DataFrame operators: sessions, ordered scans, changelogs, text and monitoring."""
