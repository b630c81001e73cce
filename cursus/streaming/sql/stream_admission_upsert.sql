-- Streaming the feed ends where loading it at once does.
FROM ${load_admissions}
