"""Marketplace domain constants. Codes are matched exactly, including case and whitespace."""

from decimal import Decimal

# Payment methods.
WAVE = "WAVE"
ORANGE_MONEY = "ORANGE_MONEY"
MAIN_METHODS = (WAVE, ORANGE_MONEY)

# Payment statuses.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
PENDING = "PENDING"
STATUSES = (SUCCESS, FAILED, PENDING)

# Anomaly severities, from lowest to highest.
MEDIUM = "MEDIUM"
HIGH = "HIGH"
CRITICAL = "CRITICAL"
SEVERITIES = (MEDIUM, HIGH, CRITICAL)

# The currency pair used for pricing, and the fallback rate when no quote is available.
XOF = "XOF"
USD = "USD"
FALLBACK_RATE = Decimal("0.00167")

# A valid phone number: Senegal's country code followed by nine ASCII digits.
PHONE_PATTERN = r"\A\+221[0-9]{9}\z"
