"""DataFrame transformations that implement the business rules of the sensor network."""
