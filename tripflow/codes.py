"""Code values from the trip data dictionary."""

# Meter providers.
VENDORS = (1, 2, 6, 7)

# Standard, two airport rates, out of town, negotiated, group ride, unknown.
RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
STANDARD_RATE = 1

# Flexible fare, card, cash, no charge, dispute, unknown, void. Only card tips are recorded.
PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)
CARD_PAYMENT = 1

# Whether the record was buffered in the vehicle and sent later.
STORE_AND_FORWARD_FLAGS = ("Y", "N")
STORED_AND_FORWARDED = "Y"

# Borough names that the lookup table uses for zones outside any real borough.
PLACEHOLDER_BOROUGHS = ("Unknown", "N/A")
