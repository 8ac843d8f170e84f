"""Models and matching: risk scoring, classification, clustering, name similarity and entity resolution."""
