"""Models of expected price behavior, fitted to historical prices."""
