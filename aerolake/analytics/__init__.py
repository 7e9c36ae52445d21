"""Weather, traffic and weather impact reports, implemented as DataFrame transformations."""
