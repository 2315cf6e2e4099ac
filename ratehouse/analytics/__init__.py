"""Time series, behaviour and conversion analytics for currency pairs."""
