"""Personal data protection: erasure requests, pseudonymization and phone number encryption."""
