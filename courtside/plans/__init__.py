"""The basketball models: staging, marts, incremental loads, embeddings, answers."""
