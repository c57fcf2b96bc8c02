"""Jobs that read, load and publish orders, and the named queries built on them."""
