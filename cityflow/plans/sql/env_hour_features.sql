SELECT * FROM @model_features({finite_hours})
