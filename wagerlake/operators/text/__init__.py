"""Jobs over support questions, help articles, notices and generated text."""
