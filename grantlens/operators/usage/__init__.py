"""Application and account analytics based on the log of entitlement usage attempts."""
