"""Medallion pipeline from raw feeds to master data: typed (bronze), cleaned and consolidated (silver), published (gold)."""
