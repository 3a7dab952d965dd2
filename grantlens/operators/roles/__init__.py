"""Role mining for existing organisational groups, based on the entitlements most members hold."""
