"""DataFrame operators: vault entities, checks, history views and join-backs."""
