"""Operations that prepare text corpora, web archives and embeddings for training."""
