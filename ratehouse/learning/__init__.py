"""Models trained on the rate movements of all currency pairs."""
