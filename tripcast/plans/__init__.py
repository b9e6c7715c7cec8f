"""End-to-end jobs. Each reads the tables under a data folder and writes into a fresh work folder."""
