"""DataFrame transformations that the jobs in `shelfcast.plans` compose."""
