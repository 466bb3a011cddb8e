"""The warehouse layers: raw (bronze), cleaned (silver) and the star schema (gold)."""
