"""Revenue, product and customer reports, implemented as DataFrame transformations."""
