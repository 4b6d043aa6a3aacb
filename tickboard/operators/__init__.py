"""DataFrame-to-DataFrame operators; each accepts batch or streaming input unless noted."""
