"""Models trained on the catalogue and pages to predict departments, page types and prices."""
