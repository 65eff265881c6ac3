"""Training-data preparation: tokens, packing, languages, archives, licences, duplicates and quality."""
