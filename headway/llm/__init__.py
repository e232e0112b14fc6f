"""Training-data preparation: filters, de-duplication, decontamination, token files and packing."""
