"""DataFrame transformations for cleaning, profiles, rules and reports."""
