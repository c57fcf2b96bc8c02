"""DataFrame-to-DataFrame operators over orders; none of them writes."""
