"""Marketing analytics: campaign revenue and return on ad spend."""
