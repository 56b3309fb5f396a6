"""A fully connected neural network classifier with data-parallel training on Spark.

Spark ML's multilayer perceptron supports only sigmoid hidden layers, needs a full pass over the
data for every step, and does not report accuracy during training. This network takes many Adam
steps per pass and records both learning curves.
"""
