SELECT * FROM feats
