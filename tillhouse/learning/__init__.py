"""Models trained on the star schema: customer segments, late deliveries, demand and recommendations."""
