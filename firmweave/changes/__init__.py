"""Change data capture (CDC): merging changes into feed snapshots, tracking history and updating the master."""
