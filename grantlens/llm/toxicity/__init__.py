"""Toxicity scoring with a small recurrent network trained on the corpus's own labels."""
