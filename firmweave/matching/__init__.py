"""Record linkage between feeds: the cascade's individual exact-match rules, plus distance, name and phone matching."""
