"""DataFrame transformations. They depend on the table schemas but are independent of storage."""
