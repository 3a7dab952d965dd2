"""N-best SentencePiece segmentation and decoding of full texts."""
