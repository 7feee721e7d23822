"""Load pipeline steps: cleanse, normalise, stage, validate, merge, publish and maintain."""
