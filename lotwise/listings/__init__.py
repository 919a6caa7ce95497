"""Business logic for cleaning, summarising and updating listings and preparing them for serving."""
