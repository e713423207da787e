"""Price forecasters and sentiment models: training, persistence, selection and inference."""
