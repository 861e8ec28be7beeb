"""Account and customer relationships: price calculations, framework contracts and groups."""
