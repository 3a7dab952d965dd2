"""Mine roles, entitlement bundles and groups from access data."""
