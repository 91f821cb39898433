"""The shop's models and reports, implemented as DataFrame transformations."""
