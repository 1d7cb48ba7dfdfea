"""Connected-component clustering: businesses across feeds, duplicate listings and commercial hotspots."""
