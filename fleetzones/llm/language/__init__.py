"""Language identification with a small byte-level convolutional neural network."""
