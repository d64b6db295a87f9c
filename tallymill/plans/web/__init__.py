"""Web analytics: sessions, landing-page reports and attribution built from nested e-commerce events."""
