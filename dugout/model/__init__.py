"""Two-stage win-probability model on Spark.

Stage 1 stacks an L2 logistic regression and gradient-boosted trees, fitted on pre-game
features, with a logistic meta-model trained on their walk-forward out-of-fold scores. Stage 2
boosts on the stage 1 score plus lineup features. Every fit is Spark work; the folds' fits run side by side.
"""
