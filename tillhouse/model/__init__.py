"""The retail data model: staging rules, business measures, dimensions, facts and the star schema."""
