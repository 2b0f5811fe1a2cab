"""Email corrections and credential provisioning for call centre staff."""
