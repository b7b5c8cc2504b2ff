"""Link graph models: spam scoring, topic inference, link prediction and page embeddings."""
