"""Critical alerts: their context, incidents and notifications."""
