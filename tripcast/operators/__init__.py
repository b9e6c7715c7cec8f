"""DataFrame-to-DataFrame operators; they compose with ``df.transform``."""
